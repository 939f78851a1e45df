-- Sums and table-rounded rates of the cleaned rows in "grouped", per value of their column g.
WITH totals AS (
    SELECT g, sum(phin) AS phin, sum(conv_num) AS conv_num,
        sum(zero_attempt_num) AS zero_attempt_num,
        sum(first_attempt_delivered) AS first_attempt_delivered, sum(fac_deno) AS fac_deno,
        sum(breach_num) AS breach_num, sum(breach_den) AS breach_den,
        coalesce(sum(phin) FILTER (payment_norm = 'COD'), 0) AS cod_vol,
        coalesce(sum(conv_num) FILTER (payment_norm = 'COD'), 0) AS cod_conv,
        coalesce(sum(phin) FILTER (payment_norm = 'Prepaid'), 0) AS pp_vol,
        coalesce(sum(conv_num) FILTER (payment_norm = 'Prepaid'), 0) AS pp_conv
    FROM grouped
    GROUP BY g
),
fractions AS (
    SELECT *,
        if(breach_den > 0, breach_num / breach_den, 0) AS breach_pct,
        if(fac_deno > 0, first_attempt_delivered / fac_deno, 0) AS fac_pct,
        if(phin > 0, zero_attempt_num / phin, 0) AS zrto_pct,
        if(phin > 0, conv_num / phin, 0) AS conv_pct,
        if(cod_vol > 0, cod_conv / cod_vol, 0) AS cod_conv_pct,
        if(pp_vol > 0, pp_conv / pp_vol, 0) AS prepaid_conv_pct,
        if(phin > 0, cod_vol / phin, 0) AS cod_share_pct,
        if(phin > 0, pp_vol / phin, 0) AS prepaid_share_pct
    FROM totals
)
SELECT COLUMNS(lambda c: c NOT LIKE '%_pct'), round_even(COLUMNS('_pct$') * 100 * 100, 0) / 100
FROM fractions
