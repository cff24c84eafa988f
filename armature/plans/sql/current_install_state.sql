-- Latest record of each install: greatest createdat, then state, then rev (NULL lowest).
SELECT install_id, uid, pid, rev, createdat, state
FROM (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY install_id
                              ORDER BY createdat DESC, state DESC NULLS LAST, rev DESC NULLS LAST,
                                       uid DESC NULLS LAST, pid DESC NULLS LAST) AS rn
    FROM installs
)
WHERE rn = 1
