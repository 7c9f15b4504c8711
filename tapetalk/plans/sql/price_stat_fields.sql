-- uses: panel_latest_price, panel_price_change
SELECT symbol, 'latest_price' AS panel, unnest(['symbol:', 'price:', 'as of:']) AS field,
       unnest([symbol, printf('%.2f', price), strftime(as_of, '%Y-%m-%d %H:%M:%S')]) AS shown
FROM panel_latest_price
UNION ALL
SELECT symbol, 'price_change', 'price change:', printf('%.4f', price_change) FROM panel_price_change
