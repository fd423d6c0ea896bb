"""Plans for the packet log and VM security rules."""
