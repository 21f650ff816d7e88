-- uses: kpi_snapshot
SELECT territory, unnest(['production', 'quota', 'price', 'shut_in']) AS card,
       coalesce(unnest([format('{:,} kbd', round(production_kbd)::BIGINT),
                        format('{:,} kbd', round(actual_kbd)::BIGINT),
                        '$' || brent_price_usd || '/bbl',
                        format('{:,} kbd', round(total_shutin_kbd)::BIGINT)]), 'N/A') AS figure,
       unnest([printf('%+.1f%% YoY', round(yoy_change_pct, 1)),
               printf('%+.1f%% vs quota', round(compliance_pct, 1)),
               NULL,
               national_shutin_pct || '% of capacity offline']) AS note
FROM kpi_snapshot
