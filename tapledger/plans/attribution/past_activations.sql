-- The logged activations as attribution requests.
SELECT *, device_key AS request_id FROM (${logged_activations})
