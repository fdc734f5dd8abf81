"""Expression builders and small numeric helpers shared by the operators."""
