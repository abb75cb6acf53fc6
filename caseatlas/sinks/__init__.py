"""Table sinks with repeatable, atomic loads: a failed load leaves the table unchanged."""
