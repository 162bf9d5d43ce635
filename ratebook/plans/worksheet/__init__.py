"""Ad hoc queries for operators setting up or verifying a load."""
