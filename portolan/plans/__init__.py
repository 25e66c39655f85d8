"""Jobs: the analytic table, its reports, its publication and its SQL surface."""
