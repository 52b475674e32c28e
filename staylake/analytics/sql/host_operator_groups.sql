WITH RECURSIVE held AS (
    SELECT DISTINCT host_id, listing_id,
           if(regexp_matches(license, '[0-9]'),
              translate(trim(license, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
              NULL) AS permit
    FROM typed_listings
    WHERE host_id IS NOT NULL AND listing_id IS NOT NULL
), linked (one, other) AS (
    SELECT a.host_id, b.host_id FROM held a JOIN held b USING (listing_id)
    UNION
    SELECT a.host_id, b.host_id FROM held a JOIN held b USING (permit)
), reached (host_id, other) AS (
    SELECT DISTINCT host_id, host_id FROM held
    UNION
    SELECT linked.other, reached.other FROM reached JOIN linked ON one = host_id WHERE reached.other < linked.other
), operators AS (
    SELECT host_id, min(other) AS operator_id FROM reached GROUP BY ALL
)
SELECT *
FROM operators
JOIN (
    SELECT operator_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT listing_id) AS group_listings
    FROM operators JOIN held USING (host_id)
    GROUP BY ALL
) USING (operator_id)
