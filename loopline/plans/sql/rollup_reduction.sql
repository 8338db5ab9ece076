SELECT count(*) AS original_count,
       count(DISTINCT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000)) * count(DISTINCT detector_id) AS aggregated_count,
       CASE WHEN count(*) > 0 THEN (1.0 - CAST(count(DISTINCT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000)) * count(DISTINCT detector_id) AS DOUBLE) / CAST(count(*) AS DOUBLE)) * 100.0 END AS reduction_pct
FROM detector_readings
