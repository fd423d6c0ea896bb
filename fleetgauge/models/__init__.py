"""Models trained on the monitoring data, and the VM placement planner."""
