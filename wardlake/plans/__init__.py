"""The batch refresh: landing files to bronze, silver and gold, followed by the audit."""
