-- Each message once.
SELECT DISTINCT *, epoch_us(sent_at) - epoch_us(event_time) > 7200000000 AS sent_late
FROM $source
