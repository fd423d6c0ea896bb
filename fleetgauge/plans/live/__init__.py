"""Plans that run the streaming jobs over stored logs."""
