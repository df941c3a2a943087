"""Query plans: the seven reports, diagnostics, data-quality checks and jobs."""
