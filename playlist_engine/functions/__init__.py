"""Column expressions shared by the jobs. None depends on ANSI mode or the session time zone."""
