-- uses: user_territories, regional_store_sales
SELECT logged_in_user, r.*
FROM user_territories JOIN regional_store_sales r ON territory IS NULL OR territory = store_region
