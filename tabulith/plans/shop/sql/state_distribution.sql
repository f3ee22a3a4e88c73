WITH RECURSIVE chain AS ${transition_matrix},
states AS (
    SELECT src AS aisle FROM chain
    UNION SELECT dst FROM chain
    UNION SELECT unnest(['checkout', 'dairy', 'drinks', 'fruit'])
),
starts(cohort, aisle, share) AS (
    SELECT 'observed', entry_aisle, share FROM ${entry_aisle_shares}
    UNION ALL VALUES ('default', 'dairy', 0.5), ('default', 'drinks', 0.25), ('default', 'fruit', 0.25)
),
walk(cohort, step, aisle, share) AS (
    SELECT cohort, 0, aisle, share FROM starts
    UNION ALL
    SELECT cohort, step + 1, coalesce(dst, aisle), sum(share * coalesce(probability, 1))
    FROM walk LEFT JOIN chain ON src = aisle
    WHERE step < 10
    GROUP BY 1, 2, 3
)
SELECT cohort, step, aisle, coalesce(share, 0) AS expected_share
FROM (SELECT DISTINCT cohort, step, states.aisle FROM walk, states WHERE step > 0)
LEFT JOIN walk USING (cohort, step, aisle)
