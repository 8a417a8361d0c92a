SELECT
    floor((epoch_us(dt) - 1000 * raw_time) / 60e6 + 0.5)::BIGINT AS offset_minutes,
    count(*) AS row_count,
    count(*) FILTER (dt::DATE <> epoch_ms(raw_time)::DATE) AS on_wrong_date,
    min(created_at) AS first_written,
    max(created_at) AS last_written
FROM stage_quakes
WHERE dt IS NOT NULL
    AND raw_time >= epoch_ms(DATE '1900-01-01') AND raw_time < epoch_ms(DATE '2100-01-01')
GROUP BY 1
