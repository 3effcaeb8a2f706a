"""Parse change feeds, merge them into stored tables and replay them as history."""
