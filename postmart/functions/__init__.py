"""Column expressions shared by the models and reports; all run inside the JVM."""
