"""Small helpers that decode the bytes of one message or one file inside a task."""
