"""Data quality checks for the inventory and tracker."""
