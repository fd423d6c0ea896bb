"""Plans that archive, maintain and audit the monitoring data."""
