"""Fleet analytics on trips, devices, locations and demand."""
