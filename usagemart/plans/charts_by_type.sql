-- Charts, creators and datasets per chart type with its display label.
WITH charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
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
SELECT c.viz_type, coalesce(l.label, c.viz_type) AS chart_type_name, count(DISTINCT c.id) AS charts,
       count(DISTINCT c.created_by_fk) AS creators, count(DISTINCT c.datasource_id) AS datasets
FROM charts c LEFT JOIN labels l ON l.code = c.viz_type
GROUP BY c.viz_type, l.label
