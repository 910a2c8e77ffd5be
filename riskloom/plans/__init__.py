"""Jobs: one function per report or task, taking a session and the folder of input tables."""
