-- The rows of "hits", each with the start s of its anchored session, found one anchor at a time.
WITH RECURSIVE instants AS (SELECT DISTINCT visitor, t, t + window_us AS reach FROM hits),
successors AS MATERIALIZED (
    SELECT a.visitor, a.t, b.t AS next_t
    FROM instants a ASOF JOIN instants b ON a.visitor = b.visitor AND a.reach < b.t
),
anchors (visitor, s) AS (
    SELECT visitor, min(t) FROM instants GROUP BY visitor
    UNION ALL
    SELECT a.visitor, n.next_t
    FROM anchors a JOIN successors n ON n.visitor = a.visitor AND n.t = a.s
)
SELECT h.*, a.s FROM hits h ASOF JOIN anchors a ON h.visitor = a.visitor AND h.t >= a.s
