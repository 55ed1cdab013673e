"""Jobs that build the layers and publish the results to a table store."""
