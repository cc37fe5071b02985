"""Reading source tables and fixed lists; writing models and scored rows."""
