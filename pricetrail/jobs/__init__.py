"""Job entry points that take storage paths and read, transform and commit data."""
