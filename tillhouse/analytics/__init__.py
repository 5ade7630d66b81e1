"""Sales, product, customer and shipping reports that supplement the dashboard."""
