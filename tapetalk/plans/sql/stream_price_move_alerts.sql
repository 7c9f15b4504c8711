WITH RECURSIVE accepted AS (
    SELECT seq, s, t, p FROM trade_records WHERE p > 0
    QUALIFY coalesce(t > max(t) OVER (PARTITION BY s ORDER BY received_at, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), anchors AS (
    SELECT arg_min(seq, t) AS seq, s, min(t) AS t, arg_min(p, t) AS p, NULL::DOUBLE AS earlier FROM accepted GROUP BY s
    UNION ALL
    SELECT arg_min(n.seq, n.t), n.s, min(n.t), arg_min(n.p, n.t), a.p
    FROM anchors a JOIN accepted n ON n.s = a.s AND n.t > a.t AND abs(n.p - a.p) >= 0.01::DOUBLE * a.p
    GROUP BY n.s, a.p
)
SELECT seq, s AS symbol, make_timestamp(t * 1000) AS trade_time, p AS price, earlier AS anchor_price,
       if(p > earlier, 'up', 'down') AS direction
FROM anchors
WHERE earlier IS NOT NULL
