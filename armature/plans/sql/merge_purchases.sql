-- One row per store order id: greatest purchased_at, then amount, then pid (NULL lowest).
SELECT purchase_id, uid, pid, amount, purchased_at
FROM (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY purchase_id
                              ORDER BY purchased_at DESC, amount DESC, pid DESC NULLS LAST,
                                       uid DESC NULLS LAST) AS rn
    FROM purchases
)
WHERE rn = 1
