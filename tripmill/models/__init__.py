"""Trip data models: table and view definitions for the mart and the interval job."""
