"""Pull archiving and change tracking between pulls."""
