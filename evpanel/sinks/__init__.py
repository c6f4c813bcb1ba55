"""Writers for predictions, reports and run logs."""
