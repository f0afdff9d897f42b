"""The syslog warehouse preset and the jobs built on it."""
