"""Plan building blocks shared by several jobs."""
