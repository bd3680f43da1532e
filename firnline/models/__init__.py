"""Statistical models fitted across all stations or countries."""
