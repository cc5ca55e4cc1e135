"""Where data comes from and goes to: tables, topics, CSV and snapshots."""
