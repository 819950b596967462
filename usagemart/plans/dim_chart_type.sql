-- Insert-only chart types: each code keyed in order of (first extract seen, code), stamped by that run.
WITH types AS (
    SELECT row_number() OVER (ORDER BY first_date, viz_type) AS sk_superset_chart_type, viz_type AS nk_superset_chart_type,
           first_date
    FROM (SELECT viz_type, min(extract_date) AS first_date FROM bi_charts WHERE viz_type IS NOT NULL GROUP BY viz_type)
),
labels(code, label) AS (VALUES
    ('bar', 'Time-series Bar Chart'), ('big_number', 'Big Number with trendline'), ('big_number_total', 'Big Number'),
    ('cal_heatmap', 'Calendar Heatmap '), ('country_map', 'Country Map'), ('deck_arc', 'deck.gl Arc'),
    ('dist_bar', 'Bar Chart'), ('echarts_area', 'Area Chart'), ('echarts_timeseries', 'Time-series Chart'),
    ('echarts_timeseries_bar', 'Time-series Bar v2'), ('echarts_timeseries_line', 'Time-series Line v2'),
    ('echarts_timeseries_smooth', 'Time-series Smooth'), ('filter_box', 'Filter Box'), ('funnel', 'Funnel Chart'),
    ('gauge_chart', 'Gauge Chart'), ('histogram', 'Histogram Chart'), ('line', 'Line Chart'),
    ('mixed_timeseries', 'Mixed Time Series'), ('partition', 'Partition Chart'), ('pie', 'Pie Chart'),
    ('pivot_table', 'Pivot Table'), ('pivot_table_v2', 'Pivot Table v2'), ('sunburst', 'Sunburst Chart'),
    ('table', 'Table'), ('time_table', 'Time Table'), ('treemap', 'Treemap Chart'), ('word_cloud', 'Word Cloud'))
SELECT t.sk_superset_chart_type, t.nk_superset_chart_type, coalesce(l.label, t.nk_superset_chart_type) AS chart_type_name,
       ((CAST(t.first_date AS TIMESTAMP) + INTERVAL 12 HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS updated_at
FROM types t LEFT JOIN labels l ON l.code = t.nk_superset_chart_type
