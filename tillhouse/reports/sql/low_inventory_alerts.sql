-- uses: latest_readings
SELECT * EXCLUDE (event_id, is_low) FROM latest_readings WHERE is_low
