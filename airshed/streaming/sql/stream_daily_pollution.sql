-- Once it has caught up, the stream holds what the batch job computes.
FROM {daily_pollution}
