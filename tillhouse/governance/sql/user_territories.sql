SELECT DISTINCT logged_in_user, mapped_region AS territory
FROM (
    SELECT user_email AS logged_in_user FROM user_region_mapping
    UNION SELECT try_cast(metadata AS JSON) ->> 'user' FROM audit_logs
)
LEFT JOIN user_region_mapping ON user_email = logged_in_user AND mapped_region IS NOT NULL
WHERE logged_in_user IS NOT NULL
