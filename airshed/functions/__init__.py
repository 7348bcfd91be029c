"""Column expressions. None of them depends on the session's time zone or on ANSI mode."""
