"""DataFrame -> DataFrame steps of the reports and jobs."""
