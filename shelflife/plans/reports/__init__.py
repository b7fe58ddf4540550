"""The five reports and their derived views."""
