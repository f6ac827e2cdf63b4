SELECT
    model_id,
    month_start,
    sum(in_bin)::BIGINT AS scores,
    sum((share - share_before) * ln(share / share_before)) AS stability_index
FROM (
    SELECT *, lag(share) OVER (PARTITION BY model_id, bin_no ORDER BY month_start) AS share_before
    FROM (
        SELECT
            model_id,
            date_trunc('month', scored_at)::DATE AS month_start,
            bin_no,
            count(*) FILTER (least(floor(10 * probability), 9) = bin_no) AS in_bin,
            (in_bin + 0.5::DOUBLE) / (count(*) + 5) AS share
        FROM valid_scores, range(10) AS bins (bin_no)
        GROUP BY model_id, month_start, bin_no
    )
)
GROUP BY model_id, month_start
