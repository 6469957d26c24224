WITH RECURSIVE hits AS (@feed_hits),
tagged AS (@anchored_hits),
moves AS MATERIALIZED (@moves),
chances (step, page, hits, chance) AS (
    SELECT 0, page, count(*), ends_with(page, '/order/done')::DOUBLE FROM moves GROUP BY page
    UNION ALL
    SELECT
        here.step + 1,
        here.page,
        count(*),
        if(ends_with(here.page, '/order/done'), 1, avg(coalesce(onward.chance, 0)))
    FROM chances here
    JOIN moves ON moves.page = here.page
    LEFT JOIN chances onward ON onward.page = moves.next_page
    WHERE here.step < 15
    GROUP BY here.step, here.page
)
SELECT page, hits, chance AS order_chance FROM chances WHERE step = 15
