"""Apply change data capture (CDC) messages from outlets, which may be late, duplicated or out of order."""
