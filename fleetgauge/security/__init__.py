"""Firewall, inspection and allow rules applied to the packet log."""
