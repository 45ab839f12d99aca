-- The activations that the archived messages bring.
WITH device_events AS (${decode_messages}), known AS (${known_devices})
${new_activations}
