"""Agency service metrics: resolution times and request recurrence."""
