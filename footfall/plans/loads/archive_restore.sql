SELECT * FROM fact_view_preview
