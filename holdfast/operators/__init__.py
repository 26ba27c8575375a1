"""Domain-independent DataFrame operators that never require a whole group to fit in a single task."""
