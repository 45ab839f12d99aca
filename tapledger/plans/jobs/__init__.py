"""Jobs that write the logs, the device cache and the statistics."""
