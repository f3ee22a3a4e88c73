SELECT entry_aisle, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM ${visit_duration}
GROUP BY entry_aisle
