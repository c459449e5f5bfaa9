"""Reading the landing tables and vendor CSV lines; writing published outputs."""
