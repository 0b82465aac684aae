WITH RECURSIVE given AS (
    SELECT DISTINCT trim(appointment_id, ' ') AS basket, lower(trim(treatment_type, ' ')) AS kind
    FROM treatments
    WHERE basket <> '' AND kind <> ''
), weighed AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM given) AS n, count(*) OVER (PARTITION BY kind) AS holders FROM given
), subsets(basket, n, kinds, by_chance) AS (
    SELECT basket, n, [kind], holders / n FROM weighed
    UNION ALL
    SELECT s.basket, s.n, list_append(kinds, kind), by_chance * holders / s.n
    FROM subsets s JOIN weighed w ON w.basket = s.basket AND w.kind > s.kinds[-1]
    QUALIFY count(*) OVER (PARTITION BY kinds, kind) >= greatest(2, s.n / 500)
)
SELECT array_to_string(kinds, ' + ') AS bundle, len(kinds)::INTEGER AS size, count(*) AS appointments,
    count(*) / n AS support, support / min(by_chance) AS lift
FROM subsets
WHERE len(kinds) > 1
GROUP BY kinds, n
