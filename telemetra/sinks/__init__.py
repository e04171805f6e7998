"""Writers: broker topics, quarantine, history and state tables, CSV logs."""
