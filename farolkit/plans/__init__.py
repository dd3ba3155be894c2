"""Multi-step plans over the bank tables: file selection, the monthly build, the current
client table and exports."""
