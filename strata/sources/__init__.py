"""Where data comes from and goes to: raw tables, delivered CSV lines and files,
and the versioned table store."""
