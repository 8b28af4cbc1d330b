"""Reports, roll-ups, analytics and writers built from the operators."""
