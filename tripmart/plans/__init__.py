"""Jobs: operators composed over the warehouse's input tables, one function per report or build."""
