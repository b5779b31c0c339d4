"""Jobs that wire operators to input folders and warehouse tables."""
