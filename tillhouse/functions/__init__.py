"""Column expressions shared by all jobs. They run in the JVM and do not depend on session configuration."""
