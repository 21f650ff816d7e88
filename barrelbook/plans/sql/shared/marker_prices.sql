SELECT price_date AS production_month, price_usd AS brent_price_usd FROM spot_prices WHERE series_id = 'MARKER'
